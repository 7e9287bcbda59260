WITH celsius AS (
    SELECT county,
        if(regexp_full_match(annual_text, ' *[+-]?[0-9]+([.][0-9]+)? *'), annual_text, NULL)::DOUBLE AS annual_c,
        if(regexp_full_match(january_text, ' *[+-]?[0-9]+([.][0-9]+)? *'), january_text, NULL)::DOUBLE AS january_c,
        if(regexp_full_match(july_text, ' *[+-]?[0-9]+([.][0-9]+)? *'), july_text, NULL)::DOUBLE AS july_c
    FROM county_temperatures
)
SELECT municipality_id, municipality_name, annual_c, january_c, july_c,
    1 / (0.4 + 0.75 * exp(-((annual_c - 21) ** 2) / 648)) AS annual_multiplier,
    1 / (0.4 + 0.75 * exp(-((january_c - 21) ** 2) / 648)) AS january_multiplier,
    1 / (0.4 + 0.75 * exp(-((july_c - 21) ** 2) / 648)) AS july_multiplier
FROM municipalities JOIN celsius USING (county)
