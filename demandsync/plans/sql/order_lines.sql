SELECT * EXCLUDE (scenario) FROM {scenario_order_lines} WHERE scenario = 'all'
