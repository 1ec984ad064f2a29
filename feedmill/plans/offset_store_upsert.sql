SELECT api_id, commit_id, committed_at, offset_value,
       NOT coalesce(regexp_matches(offset_value, '[^\x00-\x20]'), false) AS at_end,
       count(*) OVER (PARTITION BY api_id) AS commits
FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY api_id ORDER BY committed_at DESC, commit_id DESC) = 1
