SELECT weather_id,
       CASE WHEN temperature <= 0 THEN 'freezing' WHEN temperature <= 10 THEN 'cold'
            WHEN temperature <= 20 THEN 'mild' WHEN temperature <= 30 THEN 'warm'
            WHEN temperature > 30 THEN 'hot' END AS temp_category,
       CASE WHEN humidity > 0 AND humidity <= 30 THEN 'low' WHEN humidity > 30 AND humidity <= 60 THEN 'medium'
            WHEN humidity > 60 AND humidity <= 80 THEN 'high' WHEN humidity > 80 AND humidity <= 100 THEN 'very_high'
       END AS humidity_category,
       CASE WHEN wind_speed > 0 AND wind_speed <= 5 THEN 'calm' WHEN wind_speed > 5 AND wind_speed <= 10 THEN 'breezy'
            WHEN wind_speed > 10 AND wind_speed <= 15 THEN 'windy' WHEN wind_speed > 15 THEN 'strong' END AS wind_category,
       CASE WHEN precipitation > 0 AND precipitation <= 0.1 THEN 'none'
            WHEN precipitation > 0.1 AND precipitation <= 2.5 THEN 'light'
            WHEN precipitation > 2.5 AND precipitation <= 10 THEN 'moderate'
            WHEN precipitation > 10 THEN 'heavy' END AS rain_intensity
FROM weather
