-- Applicants with bureau, earlier-application and card history, per combination.
WITH ids AS (SELECT DISTINCT SK_ID_CURR AS id FROM application_train WHERE SK_ID_CURR IS NOT NULL)
SELECT id IN (SELECT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL) AS has_bureau,
       id IN (SELECT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL) AS has_previous,
       id IN (SELECT SK_ID_CURR FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL) AS has_card,
       CAST(count(*) AS BIGINT) AS applicants
FROM ids
GROUP BY ALL
