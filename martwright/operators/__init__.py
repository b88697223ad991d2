"""DataFrame -> DataFrame operators: staging, marts, checks, history and loads."""
