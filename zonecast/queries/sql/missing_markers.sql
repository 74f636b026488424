-- Texts that stand for "no value" in report fields.
SELECT unnest([
  '', 'NULL', 'null', 'S/D', 'SD', 'sd', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan',
  'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
]) AS marker
