-- uses: spelled_lines
WITH variants AS (
    SELECT site_id,
        unnest(['none', 'upper_case', 'strip_dashes', 'aliases', 'drop_seo']) AS rule_off
    FROM sites
), cased AS (
    SELECT *, if(side = 'feed', 1, -1) AS sign,
        coalesce(if(rule_off = 'strip_dashes', raw_hotel, hotel), '') AS code,
        coalesce(if(rule_off = 'upper_case', raw_channel, channel), '') AS name,
        coalesce(if(rule_off = 'upper_case', raw_sub_channel,
            upper(replace(raw_sub_channel, 'ß', 'ss'))), '') AS sub_name
    FROM spelled_lines JOIN variants USING (site_id)
), compared AS (
    SELECT site_id, rule_off,
        greatest(@sum(sign * bookings), @sum(sign * roomNights), @sum(sign * revenue), 0) AS gap
    FROM cased
    WHERE rule_off = 'drop_seo' OR name != 'SEO'
    GROUP BY site_id, rule_off, code, day, name, if(rule_off = 'aliases', sub_name,
        replace(replace(sub_name, 'BRAND + PROP', 'BRAND+PROP'), 'COREBRAND', 'CORE BRAND'))
), counted AS (
    SELECT site_id, rule_off, count(gap) AS num_keys,
        count(*) FILTER (gap >= 0.01) AS num_mismatches
    FROM variants LEFT JOIN compared USING (site_id, rule_off)
    GROUP BY ALL
)
SELECT c.*, c.num_mismatches - base.num_mismatches AS extra_mismatches
FROM counted c JOIN counted base ON base.site_id = c.site_id AND base.rule_off = 'none'
