-- Share of staged reviews mentioning each category keyword.
SELECT category, keyword, reviews, mentions,
       CAST(mentions AS DOUBLE) / NULLIF(reviews, 0) AS mention_ratio
FROM (
    SELECT 'gift_cards' AS category, 'redeem' AS keyword, count(*) AS reviews,
           count(*) FILTER (WHERE mentions_redemption) AS mentions FROM stg_gift_cards
    UNION ALL
    SELECT 'digital_music', 'stream', count(*), count(*) FILTER (WHERE mentions_streaming)
    FROM stg_digital_music
    UNION ALL
    SELECT 'digital_music', 'download', count(*), count(*) FILTER (WHERE mentions_download)
    FROM stg_digital_music
)
