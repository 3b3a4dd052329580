from rdfloom.cli import main

raise SystemExit(main())
