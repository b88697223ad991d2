"""Jobs that compose the operators: mart refreshes, loads, replays and checks."""
