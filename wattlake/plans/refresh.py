"""The daily run: every source reloaded, hourly tables rebuilt, then profile,
export and advice, in dependency order.

Each step records its result under the run's id once its tables are written.
A run stopped at any point and started again with the same id skips the
finished steps and redoes the unfinished one; every step replaces its tables
whole, so nothing is duplicated and the final tables and counts equal those
of one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.plans.balance import build_daily_buy_advice, publish_daily_buy_advice, register_energy_balance_view
from wattlake.plans.catalog import export_tables, publish_catalog_profile, register_inputs
from wattlake.plans.grid import DATASETS, publish_grid_feeds, publish_hourly_consumption
from wattlake.plans.meters import publish_meters
from wattlake.plans.municipal import TABLE_OF_TYPE, publish_municipal_production
from wattlake.plans.radiation import publish_solar_radiation
from wattlake.plans.weather import normalize_production, normalize_wind
from wattlake.session import input_key, use_utc, warehouse_root
from wattlake.sources.store import TableStore
from wattlake.sources.tables import read_input

RESULT_SCHEMA = "table_name string, row_count bigint"


class DailyRun:
    """One daily run over a folder of inputs, writing into ``store``."""

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore, run_id: str):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.run_id = run_id

    def _marker(self, step: str) -> str:
        return f"run_{self.run_id}_{step}"

    def _step(self, step: str, action) -> dict:
        done = self.store.get_state(self._marker(step))
        if done is not None:
            return done["tables"]
        tables = action()
        self.store.put_state(self._marker(step), {"tables": tables})
        return tables

    def _counts(self, names) -> dict:
        return {n: self.store.read(n).count() for n in names if self.store.exists(n)}

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def datasets(self) -> tuple[str, ...]:
        """The grid operator's datasets that this run rebuilds."""
        return DATASETS

    # steps -----------------------------------------------------------------

    def prepare(self) -> None:
        """What a run does before its first step."""
        register_inputs(self.spark, self.data_dir, self.store)

    def grid(self) -> dict:
        datasets = self.datasets()
        status = publish_grid_feeds(
            self.spark, self._input("grid_records"), self.store, f"{self.store.root}/_landing", datasets=datasets
        )
        failed = {k: v for k, v in status.items() if v.startswith("failed")}
        if failed:
            raise RuntimeError(f"grid feeds failed: {failed}")
        return self._counts(datasets)

    def municipal(self) -> dict:
        lines, units = self._input("municipal_lines"), self._input("municipalities")
        # a type without rows keeps the table of an earlier run, which is not part of this one
        return self._counts(publish_municipal_production(self.spark, self.store, lines, units)["tables"])

    def consumption(self) -> dict:
        n = publish_hourly_consumption(self.store, self._input("grid_records"))
        return {} if n is None else {"consumptie": n}

    def meters(self) -> dict:
        publish_meters(self.spark, self.store, self._input("meter_lines"))
        return self._counts(["district_power", "apartment_power"])

    def production(self) -> dict:
        self.store.replace("productie", normalize_production(self._input("production_raw")), sort_within=["tijd"])
        return self._counts(["productie"])

    def wind(self) -> dict:
        self.store.replace("wind", normalize_wind(self._input("wind_raw")), sort_within=["tijdstip"])
        return self._counts(["wind"])

    def radiation(self) -> dict:
        status = publish_solar_radiation(self.spark, self.store, self._input("radiation_responses"))
        if status.startswith("failed"):
            raise RuntimeError(f"radiation rebuild {status}")
        return self._counts(["zon"])

    def profile(self) -> dict:
        # the balance view joins tables of two earlier chains; views are not profiled
        register_energy_balance_view(self.spark, self.store)
        return self._profile_tables()

    def _profile_tables(self) -> dict:
        profile = publish_catalog_profile(self.spark, self.store)
        return {"table_metadata": profile.count()}

    def export(self) -> dict:
        report = export_tables(self.spark, self.store.database, f"{self.store.root}/_exports")
        failed = report.where(F.col("status") != "exported").count()
        if failed:
            raise RuntimeError(f"{failed} table exports failed")
        return {}

    def advice(self) -> dict:
        advice = build_daily_buy_advice(self.store.read("consumptie"), self.store.read("productie"))
        stored = publish_daily_buy_advice(self.spark, self.store, advice, f"{self.store.root}/_exports/daily_buy_advice_csv")
        return {"daily_buy_advice": stored.count()}

    def _chains(self, chains) -> dict:
        """Run chains of steps concurrently (steps inside a chain in order) as
        parallel Spark jobs; wait for all, then raise the first failure, so
        every finished step keeps its marker."""
        from concurrent.futures import ThreadPoolExecutor, wait

        def run_chain(chain):
            out = {}
            for step, action in chain:
                out.update(self._step(step, action))
            return out

        with ThreadPoolExecutor(max_workers=len(chains)) as pool:
            futures = [pool.submit(run_chain, c) for c in chains]
            wait(futures)
        written: dict = {}
        for f in futures:
            if f.exception() is not None:
                raise f.exception()
            written.update(f.result())
        return written

    def run(self) -> DataFrame:
        """Run (or resume) every step; one row per table written.

        Order: the grid feeds then consumption, the municipal tables, the
        meter tables and the other hourly tables (independent of each other,
        so they run side by side); then the profile; then export and advice.
        """
        self.prepare()
        self.store.attach(
            list(DATASETS) + list(TABLE_OF_TYPE.values())
            + ["consumptie", "district_power", "apartment_power", "productie", "wind", "zon", "table_metadata",
               "daily_buy_advice"]
        )
        written = self._chains(
            [
                [("grid", self.grid), ("consumption", self.consumption)],
                [("municipal", self.municipal)],
                [("meters", self.meters)],
                [("production", self.production), ("wind", self.wind), ("radiation", self.radiation)],
            ]
        )
        written.update(self._chains([[("profile", self.profile)]]))
        written.update(self._chains([[("export", self.export)], [("advice", self.advice)]]))
        rows = sorted((k, int(v)) for k, v in written.items())
        return self.spark.createDataFrame(rows, RESULT_SCHEMA)


def run_to_resume(store: TableStore, run_id: str | None = None) -> str:
    """The name of the run to start: a new one, unless the last did not finish
    or ``run_id`` names one.  ``finish_run`` marks it as finished."""
    last = store.get_state("latest_run") or {"finished": True}
    run = run_id or (dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") if last["finished"] else last["run"])
    store.put_state("latest_run", {"run": run, "finished": False})
    return run


def finish_run(store: TableStore, run: str) -> None:
    store.put_state("latest_run", {"run": run, "finished": True})


def daily_refresh(spark: SparkSession, data_dir: str, run_id: str | None = None, root: str | None = None) -> DataFrame:
    """Run the daily refresh over ``data_dir``.

    Each call is a run of its own and loads everything anew, unless the last
    one did not finish: then that one is resumed.  A given ``run_id`` names
    the run to start or resume instead.
    """
    use_utc(spark)
    key = input_key(data_dir)
    store = TableStore(spark, root or f"{warehouse_root(spark)}/wattlake/refresh_{key}", f"wattlake_refresh_{key}")
    run = run_to_resume(store, run_id)
    written = DailyRun(spark, data_dir, store, run).run()
    finish_run(store, run)
    return written
