"""The recipe workloads as DataFrame-to-DataFrame functions.

Each module also holds, as SQL constants, a plain statement of what its
queries return over views named after the input tables; the tests run those
statements in DuckDB and compare.
"""
