"""Java UDFs for inner loops that are slow as Spark array operations.

The UDFs ship as source and are compiled by Spark's bundled Janino compiler, so no JDK or build step is needed.
"""

import tempfile
import threading
import zipfile
from importlib.resources import files

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

_registration_lock = threading.Lock()


def _compile(spark: SparkSession, name: str, source: str) -> JavaObject:
    """Compile the UDF, add its JAR to the session so tasks can load it, and return an instance."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    with tempfile.TemporaryDirectory(prefix="staygauge-") as tmp_dir:
        with zipfile.ZipFile(f"{tmp_dir}/staygauge-{name}.jar", "w") as jar:
            for class_name, bytecode in compiler.getBytecodes().items():
                # Leave the timestamp unset so every session in an application adds a byte-identical JAR.
                jar.writestr(
                    zipfile.ZipInfo(f"{class_name.replace('.', '/')}.class"), bytecode
                )
        spark._jsparkSession.addArtifact(jar.filename)
    return (
        compiler.getClassLoader()
        .loadClass(f"staygauge.{name.replace('.', '$')}")
        .newInstance()
    )


def call_java(
    spark: SparkSession, package: str, name: str, return_type: str, *args: Column
) -> Column:
    """Call the UDF ``staygauge.<name>`` defined in a Python package's ``<name>.java``, compiling it once per session.

    A nested class such as ``Outer.Inner`` is loaded from ``Outer.java``.
    """
    function_name = f"staygauge_{name.replace('.', '_')}"
    java_session = spark._jsparkSession
    with _registration_lock:
        if not spark.catalog.functionExists(function_name):
            udf = _compile(
                spark,
                name,
                files(package)
                .joinpath(f"{name.partition('.')[0]}.java")
                .read_text("utf-8"),
            )
            java_session.udf().register(
                function_name,
                udf,
                spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_type),
            )
    return call_function(function_name, *args)
