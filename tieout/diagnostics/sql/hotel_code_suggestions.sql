-- DuckDB measures edit distance in bytes, so codes beyond ASCII are tested apart.
-- uses: one_sided_hotels
SELECT site_id, f.hotelCode AS feed_code, w.hotelCode AS warehouse_code,
    CAST(levenshtein(upper(trim(f.hotelCode, ' ')), upper(trim(w.hotelCode, ' '))) AS INT) distance,
    count(*) OVER (PARTITION BY site_id, feed_code) AS num_candidates
FROM one_sided_hotels f JOIN one_sided_hotels w USING (site_id)
WHERE f.side = 'feed' AND w.side = 'warehouse' AND distance <= 2
QUALIFY 1 = row_number() OVER (PARTITION BY site_id, feed_code ORDER BY distance, warehouse_code)
