-- The stg_subscription_boxes model.
SELECT * FROM stg_subscription_boxes
