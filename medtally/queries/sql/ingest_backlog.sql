-- Every record of a full load as inserted, skipped or rejected.
-- uses: record_outcomes
SELECT * EXCLUDE (arguments) FROM record_outcomes
