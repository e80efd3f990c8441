-- uses: source_quality_report
-- Whether all quality checks pass.
SELECT bool_and(passed) AS passed FROM source_quality_report
