"""Production reporting on Spark: released, consumed and shipped weight, and
project, other and total hours, as daily and monthly series and as weekly and
monthly report rows kept in rerun-safe history tables."""

__version__ = "0.1.0"
