SELECT route, * EXCLUDE (route) FROM checked
