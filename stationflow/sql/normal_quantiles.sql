WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
-- probability grid 0.01 .. 0.99 (position, p) and the standard normal quantile of each point
grid(i, p, theoretical) AS (VALUES
       (1, 0.01, -2.3263478740408408),
       (2, 0.02, -2.0537489106318225),
       (3, 0.03, -1.8807936081512509),
       (4, 0.04, -1.7506860712521695),
       (5, 0.05, -1.6448536269514726),
       (6, 0.06, -1.554773594596853),
       (7, 0.07, -1.4757910281791702),
       (8, 0.08, -1.4050715603096322),
       (9, 0.09, -1.3407550336902165),
       (10, 0.10, -1.2815515655446008),
       (11, 0.11, -1.2265281200366105),
       (12, 0.12, -1.17498679206609),
       (13, 0.13, -1.1263911290388005),
       (14, 0.14, -1.080319340814956),
       (15, 0.15, -1.0364333894937894),
       (16, 0.16, -0.9944578832097528),
       (17, 0.17, -0.9541652531461942),
       (18, 0.18, -0.9153650878428141),
       (19, 0.19, -0.8778962950512285),
       (20, 0.20, -0.8416212335729142),
       (21, 0.21, -0.8064212470182404),
       (22, 0.22, -0.7721932141886849),
       (23, 0.23, -0.7388468491852137),
       (24, 0.24, -0.7063025628400875),
       (25, 0.25, -0.6744897501960817),
       (26, 0.26, -0.6433454053929168),
       (27, 0.27, -0.612812991016627),
       (28, 0.28, -0.5828415072712162),
       (29, 0.29, -0.5533847195556729),
       (30, 0.30, -0.5244005127080407),
       (31, 0.31, -0.4958503473474532),
       (32, 0.32, -0.4676987991145081),
       (33, 0.33, -0.4399131656732338),
       (34, 0.34, -0.4124631294414046),
       (35, 0.35, -0.3853204664075676),
       (36, 0.36, -0.35845879325119373),
       (37, 0.37, -0.3318533464368165),
       (38, 0.38, -0.3054807880993974),
       (39, 0.39, -0.27931903444745404),
       (40, 0.40, -0.2533471031357998),
       (41, 0.41, -0.22754497664114945),
       (42, 0.42, -0.2018934791418509),
       (43, 0.43, -0.17637416478086135),
       (44, 0.44, -0.15096921549677725),
       (45, 0.45, -0.125661346855074),
       (46, 0.46, -0.10043372051146975),
       (47, 0.47, -0.0752698620998299),
       (48, 0.48, -0.050153583464733656),
       (49, 0.49, -0.025068908258711057),
       (50, 0.50, 0.0),
       (51, 0.51, 0.025068908258711057),
       (52, 0.52, 0.050153583464733656),
       (53, 0.53, 0.0752698620998299),
       (54, 0.54, 0.1004337205114699),
       (55, 0.55, 0.12566134685507413),
       (56, 0.56, 0.1509692154967774),
       (57, 0.57, 0.17637416478086118),
       (58, 0.58, 0.20189347914185077),
       (59, 0.59, 0.2275449766411493),
       (60, 0.60, 0.2533471031357998),
       (61, 0.61, 0.27931903444745404),
       (62, 0.62, 0.3054807880993974),
       (63, 0.63, 0.3318533464368165),
       (64, 0.64, 0.35845879325119373),
       (65, 0.65, 0.3853204664075676),
       (66, 0.66, 0.41246312944140484),
       (67, 0.67, 0.4399131656732339),
       (68, 0.68, 0.46769879911450835),
       (69, 0.69, 0.49585034734745304),
       (70, 0.70, 0.5244005127080407),
       (71, 0.71, 0.5533847195556728),
       (72, 0.72, 0.5828415072712162),
       (73, 0.73, 0.612812991016627),
       (74, 0.74, 0.6433454053929168),
       (75, 0.75, 0.6744897501960817),
       (76, 0.76, 0.7063025628400875),
       (77, 0.77, 0.7388468491852137),
       (78, 0.78, 0.7721932141886849),
       (79, 0.79, 0.8064212470182404),
       (80, 0.80, 0.8416212335729144),
       (81, 0.81, 0.8778962950512288),
       (82, 0.82, 0.9153650878428139),
       (83, 0.83, 0.9541652531461942),
       (84, 0.84, 0.9944578832097528),
       (85, 0.85, 1.0364333894937894),
       (86, 0.86, 1.080319340814956),
       (87, 0.87, 1.1263911290388005),
       (88, 0.88, 1.17498679206609),
       (89, 0.89, 1.2265281200366105),
       (90, 0.90, 1.2815515655446008),
       (91, 0.91, 1.3407550336902165),
       (92, 0.92, 1.4050715603096327),
       (93, 0.93, 1.4757910281791708),
       (94, 0.94, 1.5547735945968528),
       (95, 0.95, 1.6448536269514715),
       (96, 0.96, 1.7506860712521695),
       (97, 0.97, 1.8807936081512504),
       (98, 0.98, 2.053748910631822),
       (99, 0.99, 2.3263478740408408)),
q AS (SELECT quantile_cont(bikes_available::DOUBLE, [0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12, 0.13, 0.14, 0.15, 0.16, 0.17, 0.18, 0.19, 0.20, 0.21, 0.22, 0.23, 0.24, 0.25, 0.26, 0.27, 0.28, 0.29, 0.30, 0.31, 0.32, 0.33, 0.34, 0.35, 0.36, 0.37, 0.38, 0.39, 0.40, 0.41, 0.42, 0.43, 0.44, 0.45, 0.46, 0.47, 0.48, 0.49, 0.50, 0.51, 0.52, 0.53, 0.54, 0.55, 0.56, 0.57, 0.58, 0.59, 0.60, 0.61, 0.62, 0.63, 0.64, 0.65, 0.66, 0.67, 0.68, 0.69, 0.70, 0.71, 0.72, 0.73, 0.74, 0.75, 0.76, 0.77, 0.78, 0.79, 0.80, 0.81, 0.82, 0.83, 0.84, 0.85, 0.86, 0.87, 0.88, 0.89, 0.90, 0.91, 0.92, 0.93, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99]) AS qs,
             avg(bikes_available::DOUBLE) AS m, stddev_samp(bikes_available::DOUBLE) AS sd FROM snap)
SELECT g.p::DOUBLE AS p, q.qs[g.i] AS observed, g.theoretical, (q.qs[g.i] - q.m) / q.sd AS standardized
FROM grid g, q
