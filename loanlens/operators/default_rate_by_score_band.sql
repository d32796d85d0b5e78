-- Observed default rate per external score band.
SELECT external_score_band, CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS defaults,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM application_features
WHERE target IN (0, 1)
GROUP BY external_score_band
