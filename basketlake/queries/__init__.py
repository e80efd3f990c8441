"""Predefined jobs and reports. Each takes a SparkSession and a folder of exported tables, and returns a DataFrame.

Jobs that write data use a new lake or store in the shared checkpoint directory, so they never modify their input.
For a persistent lake, call the underlying plans with your own root path.
"""
