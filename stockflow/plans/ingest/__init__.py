"""The morning batch and the jobs that land and load raw downloads."""
