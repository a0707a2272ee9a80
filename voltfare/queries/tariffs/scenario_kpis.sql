-- uses: named_figures
SELECT metric_group, metric, value FROM named_figures WHERE part IS NULL
