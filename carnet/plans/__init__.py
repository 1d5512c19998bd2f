"""The student pipeline: layer plans and the jobs that run them."""
