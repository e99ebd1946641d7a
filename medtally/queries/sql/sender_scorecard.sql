-- Each sender's files, records and commonest reason for a reject.
-- uses: workbook_status, record_outcomes
WITH reasons AS (
    SELECT lower(split_part(file_name, '-', 1)) AS sender, reason, count(*) AS times,
        list_position(['short_block', 'too_long', 'bad_integer', 'ambiguous_key', 'unresolved_key'], reason) AS place
    FROM record_outcomes
    WHERE reason IS NOT NULL
    GROUP BY ALL
), senders AS (
    SELECT lower(split_part(file_name, '-', 1)) AS sender, count(*) AS files,
        count(*) FILTER (status = 'failed') AS failed_files, sum(w.record_count)::BIGINT AS record_count,
        sum(w.rejected)::BIGINT AS rejected, sum(w.rejected) / nullif(sum(w.record_count), 0) AS reject_rate
    FROM workbook_status w
    GROUP BY 1
)
SELECT *, (SELECT first(reason ORDER BY times DESC, place) FROM reasons r WHERE r.sender = s.sender) AS main_reason
FROM senders s
