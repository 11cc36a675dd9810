WITH aliased AS (
    SELECT *,
        CASE publisher
            WHEN 'hpa' THEN MAP {'placement': 'search_type', 'rank_avg': 'true_rank_avg'}
            WHEN 'trivago' THEN MAP {'rank_avg': 'pos_avg'}
        END AS aliases
    FROM report_requests
)
SELECT request_id, publisher,
    [coalesce(aliases[name], name) FOR name IN fields] AS fields,
    [coalesce(aliases[name], name) FOR name IN dimensions] AS dimensions,
    [
        CASE WHEN f IS NOT NULL THEN {'field': coalesce(aliases[f.field], f.field),
            'operation': f.operation, 'value': f.value, 'or_group': f.or_group} END
        FOR f IN filters
    ] AS filters
FROM aliased
