WITH dates AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS date FROM status_history),
f AS (
  SELECT d.date, h.name AS holiday_name,
         (SELECT min(x.date - d.date) FROM holidays x WHERE x.date > d.date) AS nxt,
         (SELECT min(d.date - x.date) FROM holidays x WHERE x.date < d.date) AS prv,
         EXISTS (SELECT 1 FROM holidays x WHERE x.date = d.date + 1) AS eve,
         EXISTS (SELECT 1 FROM holidays x WHERE x.date = d.date - 1) AS aft
  FROM dates d LEFT JOIN holidays h ON h.date = d.date)
SELECT date, (holiday_name IS NOT NULL)::INT AS is_holiday, holiday_name,
       eve::INT AS is_holiday_eve, aft::INT AS is_holiday_after,
       coalesce(holiday_name IN ('New Year''s Day', 'Independence Day', 'Thanksgiving', 'Christmas Day',
                                 'Memorial Day', 'Labor Day'), false)::INT AS is_major_holiday,
       least(coalesce(nxt, 365), 365)::INT AS days_to_next_holiday,
       least(coalesce(prv, 365), 365)::INT AS days_from_last_holiday,
       (least(coalesce(nxt, 365), 365) <= 3 OR least(coalesce(prv, 365), 365) <= 3)::INT AS is_holiday_week
FROM f
