WITH festival AS (
    SELECT visitors FROM trading_days, (
        SELECT quantile_cont(visitors, 0.25) AS q1, quantile_cont(visitors, 0.75) AS q3 FROM trading_days WHERE festive)
    WHERE festive AND visitors > q1 - (q3 - q1) AND visitors < q3 + (q3 - q1)
),
kept AS (
    SELECT 'festival' AS series, visitors FROM festival
    UNION ALL SELECT 'not_festival', visitors FROM trading_days
              WHERE NOT festive AND visitors <= (SELECT max(visitors) FROM festival)
),
ranges AS (
    SELECT series, count(*) AS size, if(min(visitors) = max(visitors), 0.5, 0)::DOUBLE AS margin,
           min(visitors) - margin AS low, max(visitors) + margin - low AS span
    FROM kept GROUP BY series
)
SELECT series, i::INT AS bin, low + span * i / 10 AS lower_edge, low + span * (i + 1) / 10 AS upper_edge,
       count(*) FILTER (10 * (visitors - low) >= span * i AND (10 * (visitors - low) < span * (i + 1) OR i = 9))
           AS store_days,
       store_days / (size * span / 10) AS density
FROM kept JOIN ranges USING (series), range(10) bins(i)
GROUP BY series, i, low, span, size
