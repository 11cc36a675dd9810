-- uses: paired_sides
SELECT * EXCLUDE (trigger_id) FROM paired_sides WHERE trigger_id IS NULL
