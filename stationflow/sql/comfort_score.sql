SELECT weather_id,
       least(greatest(0.5 + CASE WHEN temperature BETWEEN 15 AND 25 THEN 0.3 ELSE 0 END
                          - CASE WHEN precipitation > 0 THEN 0.4 ELSE 0 END
                          - CASE WHEN wind_speed > 10 THEN 0.2 ELSE 0 END, 0), 1)::DOUBLE AS comfort_score
FROM weather
