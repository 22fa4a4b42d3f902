"""pulmo: Spark jobs for labelled chest X-ray collections.

The package cleans and profiles multi-label study metadata, links studies to
PNG and DICOM files, compares pixel-intensity distributions between cohorts,
builds reproducible training sets, prepares images, trains and applies a binary
classifier for the target finding, and evaluates scored runs.  Every operator
takes and returns Spark DataFrames; the work runs in Spark tasks.
"""

__version__ = "0.1.0"
