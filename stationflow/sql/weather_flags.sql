WITH f AS (
  SELECT weather_id,
         coalesce(temperature BETWEEN 15 AND 25, false)::INT AS is_comfortable_temp,
         coalesce(wind_speed > 10, false)::INT AS is_windy,
         coalesce(precipitation > 0, false)::INT AS is_rainy,
         coalesce(visibility < 1000, false)::INT AS is_poor_visibility,
         coalesce(lower(weather_condition) = 'clear', false)::INT AS is_clear,
         coalesce(contains(lower(weather_condition), 'cloud'), false)::INT AS is_cloudy,
         coalesce(contains(lower(weather_condition), 'rain'), false)::INT AS is_rain,
         coalesce(contains(lower(weather_condition), 'snow'), false)::INT AS is_snow,
         coalesce(contains(lower(weather_condition), 'storm') OR contains(lower(weather_condition), 'thunder'), false)::INT AS is_storm
  FROM weather)
SELECT *, CASE WHEN is_storm = 1 THEN 5 WHEN is_snow = 1 THEN 4 WHEN is_rain = 1 THEN 3
               WHEN is_cloudy = 1 THEN 2 WHEN is_clear = 1 THEN 1 ELSE 0 END AS weather_severity,
       (2 * is_rainy + is_windy + 3 * is_snow + (1 - is_comfortable_temp))::INT AS bad_weather_index
FROM f
