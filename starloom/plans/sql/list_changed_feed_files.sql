SELECT path, size_bytes, modified_at FROM feed_files WHERE starts_with(path, 'landing/postings/') AND ends_with(path, '.csv') AND size_bytes > 0 AND modified_at > TIMESTAMP '2026-09-01 00:00:00'
