-- The stg_digital_music model.
SELECT * FROM stg_digital_music
