-- The enclosing statement's `purchases` after the latest correction of each.
WITH latest AS (
    SELECT * FROM txn_corrections
    QUALIFY row_number()
        OVER (PARTITION BY txn_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT * FROM purchases ANTI JOIN latest USING (txn_id)
UNION ALL
SELECT * EXCLUDE (correction_id, corrected_at, voided) FROM latest WHERE voided IS NOT TRUE
