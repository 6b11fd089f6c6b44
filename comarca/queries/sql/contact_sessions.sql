SELECT * EXCLUDE (route), len(route)::INTEGER AS answers,
    coalesce(array_to_string(route, '>'), '') AS answer_path
FROM call_routes
