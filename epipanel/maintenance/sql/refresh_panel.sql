-- The panel as a full build would make it from the revised case table.
-- uses: merge_case_revisions as cases_to_enrich, enriched_cases
SELECT * FROM enriched_cases
