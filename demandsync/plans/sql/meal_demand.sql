SELECT * EXCLUDE (scenario) FROM {scenario_demand} WHERE scenario = 'all'
