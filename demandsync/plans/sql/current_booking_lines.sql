SELECT * EXCLUDE (scenario) FROM {scenario_lines} WHERE scenario = 'all'
