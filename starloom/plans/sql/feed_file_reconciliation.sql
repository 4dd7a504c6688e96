WITH listed AS (SELECT DISTINCT path FROM feed_files WHERE kind = 'postings_csv'), rows AS (SELECT _file AS path, count(*) AS n_rows FROM raw_postings GROUP BY 1)
SELECT path, 'no_rows' AS issue, 0::BIGINT AS n_rows FROM listed WHERE path NOT IN (SELECT path FROM rows)
UNION ALL
SELECT path, 'unlisted' AS issue, n_rows FROM rows WHERE path NOT IN (SELECT path FROM listed)
