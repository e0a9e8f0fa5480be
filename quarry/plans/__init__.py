"""The jobs, one module per data domain; each has DataFrame functions and run_* readers."""
