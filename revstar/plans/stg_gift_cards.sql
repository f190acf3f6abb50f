-- The stg_gift_cards model.
SELECT * FROM stg_gift_cards
