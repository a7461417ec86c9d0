"""Energy consumption and demand queries."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import correlations, energy, sketches
from wattloom.sources.dataset import Dataset


def building_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, mean and time range per building, including those with no readings."""
    dataset = Dataset(spark, data_dir)
    return energy.building_summary(dataset.readings(), dataset.layouts())


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy by day, week and month, per building and in total."""
    return energy.energy_rollup(Dataset(spark, data_dir).readings())


def submeter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each building's consumption by sub-meter, including the unmetered remainder."""
    return energy.submeter_breakdown(Dataset(spark, data_dir).readings())


def daily_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak demand, base load and load factor per building and day."""
    return energy.daily_peak_demand(Dataset(spark, data_dir).readings())


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's load in the 15-minute slot with the highest total demand each day."""
    return energy.coincident_peak(Dataset(spark, data_dir).readings())


def top_consumers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top `places` buildings by energy consumption for each day."""
    return energy.top_consumers(Dataset(spark, data_dir).readings(), places)


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load statistics per building and hour of the week."""
    return energy.weekly_load_profile(Dataset(spark, data_dir).readings())


def week_over_week_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each building's daily energy with the same day of the previous week."""
    return energy.week_over_week_energy(Dataset(spark, data_dir).readings())


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load each building meets or exceeds for given percentages of the time."""
    return energy.load_duration_curve(Dataset(spark, data_dir).readings())


def load_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute loads that are outliers relative to the building's preceding 24 hours."""
    return energy.load_spikes(Dataset(spark, data_dir).readings())


def readings_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the latest outdoor temperature for its building."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.tagged("meter_readings")
    samples = dataset.tagged("climate_samples")
    return energy.readings_with_temperature(readings, samples)


def meter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise meter correlations within each building."""
    return correlations.meter_correlations(
        Dataset(spark, data_dir).tagged("meter_readings")
    )


def approx_meter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles for each meter."""
    return sketches.meter_quantiles(Dataset(spark, data_dir).readings())


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of buildings and meters reporting values per day and week."""
    return sketches.active_meters(Dataset(spark, data_dir).readings())


def approx_frequent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: buildings that send at least 1% of all messages."""
    return sketches.chatty_senders(Dataset(spark, data_dir).messages())
