-- uses: reconcile_all_sites
SELECT * REPLACE (
    coalesce(hotelCode, '') AS hotelCode, coalesce(channelName, '') AS channelName,
    coalesce(subChannelName, '') AS subChannelName,
    coalesce(brand_enterprise, '') AS brand_enterprise, coalesce(brand_pm, '') AS brand_pm)
FROM reconcile_all_sites
