"""Reading keyed logs and writing them back."""
