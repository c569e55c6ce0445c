-- Each target's label, plausible values, tolerance and typical miss.
SELECT target, label, display_order, step::DOUBLE AS step, lowest, highest, tolerance, error_scale
FROM (VALUES
    ('beds', 'Bedrooms', 1, 1, 0, 20, 1, 1),
    ('baths', 'Bathrooms', 2, 0.5, 0, 20, 0.5, 1),
    ('garage', 'Garage', 3, 1, 0, 10, 1, 2),
    ('stories', 'Stories', 4, 0.5, 0, 6, 0.5, 1),
    ('sqft', 'Square Footage', 5, 1, 150, 25000, 250, 1200),
    ('year_built', 'Year Built', 6, 1, 1700, 2035, 5, 25)
) AS traits(target, label, display_order, step, lowest, highest, tolerance, error_scale)
