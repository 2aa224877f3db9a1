import os
import uuid

import pytest

from lakeshore.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="lakeshore-tests", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


@pytest.fixture
def most_tasks(spark):
    """A function that runs an action and tells its result and the tasks of its largest stage."""
    def run(action):
        context, group = spark.sparkContext, uuid.uuid4().hex
        context.setJobGroup(group, "count tasks")
        try:
            result = action()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        status = context.statusTracker()
        stages = [stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds]
        return result, max(info.numTasks for info in map(status.getStageInfo, stages) if info)
    return run
