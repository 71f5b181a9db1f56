SELECT *, 'v1' AS features_version
FROM deck_stats
