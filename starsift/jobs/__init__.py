"""Batch jobs that read inputs, validate results and publish tables to an output folder.

Every job returns the `Version` it published. Rerunning a job replaces its output; a job that is
interrupted or fails validation leaves the previous output in place.
"""
