FROM {{confusion_ratios}}
