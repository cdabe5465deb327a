"""Jobs that compose operators into pipelines, reading from the warehouse and saving the results."""
