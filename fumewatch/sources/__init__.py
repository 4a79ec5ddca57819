"""Inputs and outputs: line tables, text files, the station registry, file
listings and sinks."""
