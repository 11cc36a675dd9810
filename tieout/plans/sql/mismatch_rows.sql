-- uses: reconcile_all_sites
SELECT * FROM reconcile_all_sites WHERE hasDiff = 1
