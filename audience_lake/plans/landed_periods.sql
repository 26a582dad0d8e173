-- Period keys of .json files directly inside the recovery folder of the lake listing.
WITH f AS (
    SELECT substr(path, length('s3a://audience-lake/recovery/stats/') + 1) AS name FROM lake_listing
    WHERE starts_with(path, 's3a://audience-lake/recovery/stats/')
)
SELECT DISTINCT replace(replace(name, 'stats_', ''), '.json', '') AS period
FROM f WHERE strpos(name, '/') = 0 AND ends_with(name, '.json')
