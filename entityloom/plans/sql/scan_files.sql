-- Files whose path matches '**/catalog.yml' ignoring case, at most 1 MiB.
SELECT file_id, repo, branch, path, size, encoding, content
FROM repo_files
WHERE type = 'file'
  AND regexp_matches(lower(path), '^([^/]*/)*catalog\.yml$')
  AND size <= 1048576
