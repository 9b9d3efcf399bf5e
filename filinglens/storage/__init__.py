"""Storage layer: the input tables in a data folder and the warehouse tables maintained by jobs."""
