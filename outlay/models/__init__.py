"""Statistical models of execution.

Spark aggregates the data into sums whose count depends only on the number of function codes (at
most 100). Only these aggregates and fixed-size samples are collected to the driver for fitting.
"""
