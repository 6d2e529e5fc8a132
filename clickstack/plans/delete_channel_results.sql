-- Store rows of reader-app's channel report for 2026-12-14.
SELECT count(*) AS matched
FROM behavior_statistics
WHERE appName = 'reader-app' AND analysisType = 'readChannel' AND analysisDate = DATE '2026-12-14'
