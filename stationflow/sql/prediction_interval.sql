SELECT prediction_id, greatest(0, predicted_demand::DOUBLE - 1.96 * 0.15 * predicted_demand::DOUBLE) AS lower,
       predicted_demand::DOUBLE + 1.96 * 0.15 * predicted_demand::DOUBLE AS upper, 0.95 AS confidence_level
FROM predictions
