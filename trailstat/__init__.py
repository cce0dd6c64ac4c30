"""trailstat: sport-activity and blog analytics as composable Spark DataFrame jobs.

Three families of jobs share one package:

* tracks  -- GPS track points to step distances, fast/slow interval classes and pace reports;
* rides   -- cycling segment efforts to power-by-grade distributions and fitted curves;
* posts   -- blog listings and HTML bodies to word counts, weekly cadence and top terms.

Every operator takes and returns a DataFrame and builds a lazy plan; nothing is collected to
the Spark driver. Grouped operators take their grouping keys so that one job serves many
tracks, athletes or blogs at once.
"""

__version__ = "0.1.0"
