"""Hospital stay profiling and analysis of the factors associated with readmission."""
