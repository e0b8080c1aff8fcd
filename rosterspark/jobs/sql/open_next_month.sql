-- uses: month_names
WITH opened AS (
    SELECT *, (date_trunc('month', period) + INTERVAL 1 MONTH)::DATE AS next_period,
        list_filter(generate_series(next_period, last_day(next_period), INTERVAL 1 DAY),
                    lambda d: isodow(d) IN (4, 7)) AS dates
    FROM roster_drafts
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY period DESC, draft_id DESC) = 1
)
SELECT team_id, draft_id AS from_draft_id, next_period AS period,
    upper(month_name[1]) || month_name[2:] || ' ' || year(next_period) AS title,
    coalesce(sunday_time, '') AS sunday_time, coalesce(thursday_time, '') AS thursday_time,
    coalesce(motto, '') AS motto, coalesce(location, '') AS location,
    array_to_string(list_transform(dates, lambda d: strftime(d, '%d')), ',') AS days,
    len(dates)::INT AS n_services
FROM opened JOIN month_names ON month_no = month(next_period)
