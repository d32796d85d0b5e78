-- Cards whose earlier application is missing, with their month counts.
SELECT c.SK_ID_PREV AS prev_application_id, c.SK_ID_CURR AS user_id, CAST(count(*) AS BIGINT) AS card_months
FROM credit_card_balance c
WHERE NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV)
GROUP BY c.SK_ID_PREV, c.SK_ID_CURR
