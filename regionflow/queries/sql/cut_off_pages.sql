SELECT run_id, state, page, listings FROM (${board_responses}) WHERE kept
