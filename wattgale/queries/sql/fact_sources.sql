SELECT *
FROM (VALUES ('national_intensity', 'national'), ('national_mix', 'generation'), ('regional_intensity', 'regional'),
             ('regional_mix', 'regional'), ('weather', 'weather'), ('prices', 'prices'), ('generation', 'megawatts'),
             ('capacity', 'capacity')) AS facts(fact, source)
