"""DataFrame operators: the five core tasks and the skew-safe primitives shared by all jobs."""
