SELECT fuel_id::INT AS fuel_id, fuel
FROM unnest(['wind', 'solar', 'hydro', 'biomass', 'nuclear', 'imports', 'other', 'gas', 'coal', 'storage'])
     WITH ORDINALITY AS fuels(fuel, fuel_id)
