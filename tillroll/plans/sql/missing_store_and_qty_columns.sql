-- The schema finding for POS lines read without their store and qty columns.
SELECT 'ERROR' AS severity, 'missing_required_columns' AS "check", CAST(2 AS BIGINT) AS count,
    'The input has no column store, qty, so no other rule was run.' AS note, 'Add the column to the export or name its header in the column map.' AS action
