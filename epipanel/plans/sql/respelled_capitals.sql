-- Capitals as the country table spells them, and as the weather table does.
SELECT *
FROM (
    VALUES
        ('Athenai', 'Athens'),
        ('Bruxelles [Brussel]', 'Brussels'),
        ('Bucuresti', 'Bucharest'),
        ('Helsinki [Helsingfors]', 'Helsinki'),
        ('Kyiv', 'Kiev'),
        ('Lisboa', 'Lisbon'),
        ('Luxembourg [Luxemburg/L', 'Luxembourg'),
        ('Praha', 'Prague'),
        ('Roma', 'Rome'),
        ('Wien', 'Vienna'),
        ('Warszawa', 'Warsaw')
) AS spellings (in_countries, in_weather)
