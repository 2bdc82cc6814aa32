-- Condition rows outside the declared hour and traffic-level domains.
SELECT 'weather_traffic_flags' AS table_name, 'hour between 0 and 23' AS rule,
       count(*) FILTER (WHERE hour IS NOT NULL AND (hour < 0 OR hour > 23)) AS violations
FROM weather_traffic_flags
UNION ALL
SELECT 'weather_traffic_flags', 'traffic_level in (low, medium, high)',
       count(*) FILTER (WHERE traffic_level IS NOT NULL AND traffic_level NOT IN ('low', 'medium', 'high'))
FROM weather_traffic_flags
